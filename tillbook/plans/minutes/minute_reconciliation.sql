SELECT * FROM $compared_minutes WHERE problem IS NOT NULL
