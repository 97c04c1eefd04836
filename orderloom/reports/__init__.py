"""Dashboard reports and KPIs, and the jobs that publish them."""
