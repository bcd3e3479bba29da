"""DataFrame operators: row selection, the horizon upsert, reports, audits and schedule checks."""
