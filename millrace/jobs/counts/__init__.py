"""Event counts by user, type and country."""
