"""Readers and writers: landing tables, landing files, zone folders, exports."""
