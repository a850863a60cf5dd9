"""Contract and invoice documents: field extraction and cross-checks with CRM and ERP."""
