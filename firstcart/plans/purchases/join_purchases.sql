SELECT push_id, createdate, id_check FROM links
