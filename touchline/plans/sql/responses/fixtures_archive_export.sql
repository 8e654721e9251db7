SELECT * FROM fixture_elements
