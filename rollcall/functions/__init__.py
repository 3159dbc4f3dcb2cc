"""Column expressions shared by the reports. They use only built-in Spark functions, with no UDFs."""
