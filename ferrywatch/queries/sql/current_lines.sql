SELECT file_id, extract_kind, cells FROM landed_lines WHERE accepted AND NOT superseded
