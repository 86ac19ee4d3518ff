SELECT msg_partition, msg_offset, id_salon, create_date, total FROM decoded_sales
