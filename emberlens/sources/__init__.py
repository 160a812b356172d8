"""Reading the employee tables, parsing delivered CSV lines, CSV files and sinks."""
