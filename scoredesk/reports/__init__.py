"""Reports over the stored logs, implemented as DataFrame transformations."""
