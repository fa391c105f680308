"""DataFrame-to-DataFrame steps: ingestion, stations, aggregates, reports, rendering."""
