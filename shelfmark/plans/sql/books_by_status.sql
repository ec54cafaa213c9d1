SELECT * FROM books WHERE lower(rtrim(status)) = 'yes'
