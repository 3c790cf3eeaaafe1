"""Jobs that compose the operators into the bronze, silver and gold tables, the
model runs and the dashboard queries."""
