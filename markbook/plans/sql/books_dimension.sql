SELECT book, desk_name, base_currency FROM books
