SELECT * FROM site_pages WHERE starts_with(url_text, '/item/')
