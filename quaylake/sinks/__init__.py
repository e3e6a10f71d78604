"""Writers: partition overwrite, CSV export and commit markers for restartable runs."""
