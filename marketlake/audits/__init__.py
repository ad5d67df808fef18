"""Data quality audits for delivered files, raw zones and table contents."""
