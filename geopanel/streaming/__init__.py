"""Results updated incrementally from file streams.

Reports and mobility rows arrive weeks late and get revised, so no watermarks are used and no rows
are dropped. State therefore never expires, so any state that grows with the number of places is
kept in keyed Parquet tables rather than in Spark's state store. Results do not depend on arrival
order, batch sizes or restarts.
"""
