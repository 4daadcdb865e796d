SELECT parent_resource FROM license_pages
EXCEPT
SELECT parent_resource FROM license_pages WHERE page_error <> ''
