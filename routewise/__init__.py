"""Route-usage analytics on Spark.

The package turns the logs of a commuter route finder (searches, saves,
comments, account and catalogue changes) into a star schema and answers
the questions its admin pages ask: top-k, trend, roll-up, drill-down, slice,
dice and ranking.  It also matches free-text origins and destinations to the
route catalogue in bulk or as a stream, reshapes nested itineraries, applies
queued changes to the operational tables and exports reports.

Every operator is a function from DataFrames to DataFrames built from
Spark's own column expressions; nothing is collected to the driver.
"""

__all__ = ["session", "schemas"]
