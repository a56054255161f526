SELECT * FROM good_lines
