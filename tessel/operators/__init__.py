"""Composable DataFrame operators: cleaning, keys, analytics, joins and change-log replay."""
