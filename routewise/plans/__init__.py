"""Multi-step jobs: atomic snapshots, the warehouse refresh, dashboard panels."""
