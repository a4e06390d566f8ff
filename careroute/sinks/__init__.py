"""Writers: versioned tables, keyed hash upserts and atomic snapshots."""
