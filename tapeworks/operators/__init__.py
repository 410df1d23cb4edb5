"""DataFrame operators of the market warehouse.

* ``listings`` -- ticker-listing records: flatten, dedupe, universe, dimension.
* ``bars`` -- bar records: typing, dedupe, validation and feed reports.
* ``ledgers`` -- file and date ledgers, feed-day discovery and audits.
* ``warehouse`` -- star schema builders and load checks.
* ``measures`` -- dashboard price and volume measures over the daily fact.
"""
