"""The reports: per ticker, per sector or industry, and per company trend."""
