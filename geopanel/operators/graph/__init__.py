"""Graph algorithms as joins and aggregations over edge tables with ``src`` and ``dst``."""
