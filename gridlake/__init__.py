"""gridlake: a Spark-native data lake for hourly electricity and weather feeds.

Raw hourly feeds are checked, cleaned and upserted into silver tables, modelled
as a star schema with hashed keys and insert-only incremental loads, and turned
into analysis tables, time-series features and MLlib forecasts. Every step is a
DataFrame transformation that Catalyst plans; see README.md for the layout.
"""

__version__ = "0.1.0"
