"""Writers: lake partitions, datasets, catalog tables and views."""
