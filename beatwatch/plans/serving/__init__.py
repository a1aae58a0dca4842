"""The serving tables, and the dashboard that reads them."""
