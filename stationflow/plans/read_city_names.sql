-- Name lines with trailing Unicode white space removed.
SELECT line_no, regexp_replace(value, '[\s\p{Z}\x{85}]+$', '') AS name FROM city_names
