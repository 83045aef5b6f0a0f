"""Plans: views and the reports and jobs composed from them."""
