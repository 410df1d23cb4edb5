"""Whole jobs over a landing zone.

Each job takes the session and the folder that holds the raw tables
(``listing_files``, ``bar_files``, ``bar_records``, ``loaded_files``,
``loaded_dates``, ``ticker_snapshot``) and returns a result DataFrame.  Jobs
that write (staging, warehouse loads, exports, publishing) do so under a
fresh folder in the session's shared checkpoint folder and return what they
read back.
"""
