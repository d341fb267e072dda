"""Read-only reports on sales, inventory, receivables, exchange rates and job health."""
