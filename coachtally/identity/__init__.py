"""Identity resolution within and across the customer database and the case system."""
