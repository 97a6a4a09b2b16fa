"""Named jobs over a folder of campus tables, each with the SQL that states its result."""
