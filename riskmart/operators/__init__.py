"""DataFrame transforms. Each handles any number of snapshots in a single query plan."""
