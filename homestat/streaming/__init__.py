"""Incremental ingest of landed exports and the per-listing current state."""

from homestat.streaming.ingest import announce, eligible_stream, read_combined, stream_monthly_exports
from homestat.streaming.state import latest_snapshots, read_current_state, stream_current_state, upsert

__all__ = ["announce", "eligible_stream", "read_combined", "stream_monthly_exports", "latest_snapshots",
           "read_current_state", "stream_current_state", "upsert"]
