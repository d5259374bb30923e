"""The CRM/ERP sales warehouse: silver and gold builds, loads, checks and reports."""
