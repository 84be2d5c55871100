"""Great-circle distance joins and aggregations over points with ``id``, ``lat`` and ``lon``."""
