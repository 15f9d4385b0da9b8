"""Writers: per-train appends, write-once tables, full overwrites and latest-wins merges."""
