SELECT flow_id, row_number() OVER (ORDER BY flow_id)::INT AS position,
       src_ip, dst_ip, flow_time, total_fwd_packet, label1, label2
FROM flows
WHERE src_ip = '10.152.152.11' AND label2 = 'P2P'
  AND flow_id IN (SELECT flow_id FROM read_flows WHERE epoch BETWEEN 1456185600 AND 1456272000)
QUALIFY position <= 20
