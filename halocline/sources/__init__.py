"""Sources and sinks: index text, NetCDF files, archives, the profile store and exports."""
