"""Table maintenance jobs: snapshots, archives, incremental loads and exports."""
