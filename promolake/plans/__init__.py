"""The batch pipeline: ingestion, cleaning, star schema, marts, incremental loads and exports."""
