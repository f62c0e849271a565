"""DataFrame-to-DataFrame operators over snapshots, deltas and live order tables."""
