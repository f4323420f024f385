"""Jobs that read a folder of landed tables and return DataFrames."""
