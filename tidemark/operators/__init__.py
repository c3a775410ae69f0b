"""DataFrame operators: deliveries, lookup join, cleaning, rolling windows, profiles."""
