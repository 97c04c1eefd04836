"""Sales, customer, delivery and market basket analytics that complement the dashboard reports."""
