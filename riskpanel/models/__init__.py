"""Feature encoding and boosted-tree models built on MLlib."""
