SELECT * FROM sel_elements
