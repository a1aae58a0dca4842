SELECT * FROM cleaned_lines
