"""Keep a stored fact table up to date as deliveries, rules and the lookup change."""
