"""Read-only reports and audits over warehouse tables, whether or not they are persisted."""
