SELECT * FROM typed_riders
