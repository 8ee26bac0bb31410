"""Reports and audits over messages, readings, stored windows and dead letters."""
