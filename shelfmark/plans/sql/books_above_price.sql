SELECT * FROM books WHERE rental > 4.0
