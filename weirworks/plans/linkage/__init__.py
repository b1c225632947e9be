"""Record linkage: match records that describe the same dam, within and across sources."""
