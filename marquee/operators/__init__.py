"""DataFrame -> DataFrame steps of the Silver job and the marts."""
