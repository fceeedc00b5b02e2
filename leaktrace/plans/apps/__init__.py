"""Report snapshots and alerts on each app's share of daily case orders."""
