"""DataFrame-to-DataFrame operators: filters, the feature table, reports, audits and ingestion."""
