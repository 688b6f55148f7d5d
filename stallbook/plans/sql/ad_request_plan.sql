SELECT response_id, item_no, run_id, (item ->> '$.advertId')::BIGINT AS campaign_id, fetch_day AS day,
       printf('{"id":%d,"dates":["%s","%s"]}', campaign_id, day::TEXT, day::TEXT) AS request_item
FROM response_items
WHERE endpoint = 'campaign_list'
  AND json_type(item, '$.advertId') LIKE '%BIGINT'
  AND json_extract(item, '$.status')::TEXT IN ('9', '9.0')
