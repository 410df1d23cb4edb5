"""Structured Streaming jobs.

* ``staging`` -- landed bar files to the staged bars table, exactly once.
* ``latest_close`` -- a continuously updated latest bar per ticker.
* ``market_totals`` -- per-date market totals that late bars keep updating.

Every job runs with a checkpoint location, so a restarted query resumes at
the first unfinished micro-batch, and every batch writes into its own
``batch_id=<n>`` folder with overwrite, so a replayed batch replaces its own
output instead of adding to it.  ``trigger(availableNow=True)`` processes
what is there and stops; a long-running deployment uses a processing-time
trigger instead.
"""
