"""Building blocks for streaming jobs: flows, ordered streams, the streaming ledger, deployments and replays."""
