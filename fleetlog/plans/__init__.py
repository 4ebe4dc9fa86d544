"""End-to-end plans: discovery, sync, decommissioning and inventory refresh."""
