"""The warehouse's loads, merges and audits, composed from the operators for the CRM and ERP tables."""
