"""Sources and sinks: input tables, the warehouse store, CSV files and JDBC databases."""
