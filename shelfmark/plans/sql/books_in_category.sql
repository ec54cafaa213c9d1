SELECT * FROM books WHERE category = 'Classic'
