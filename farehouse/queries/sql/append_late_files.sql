SELECT * FROM loadable_uploads
